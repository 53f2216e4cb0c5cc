"""Read and write files, directories and databases. Paths may be any Hadoop-compatible URI."""
