"""Column expressions and the ASCII folding UDF."""
