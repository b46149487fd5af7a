"""Customer accounts, billing and consumption."""
