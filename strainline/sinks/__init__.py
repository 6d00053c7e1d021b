"""Where results go: the fact store and CSV extracts."""
