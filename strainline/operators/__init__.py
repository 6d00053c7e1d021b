"""DataFrame -> DataFrame building blocks. Each works with ``DataFrame.transform``."""
