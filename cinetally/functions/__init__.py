"""Column expressions for parsing catalog lines, titles, words, genres and time periods."""
