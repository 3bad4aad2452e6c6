"""Graph sources and result sinks: tables, text files, generators and stored tables."""
