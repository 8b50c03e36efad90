"""Column expressions that never raise on malformed strings, regardless of ANSI mode."""
