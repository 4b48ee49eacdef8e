"""Column expressions. Unless stated otherwise, invalid input returns null regardless of ANSI mode."""
