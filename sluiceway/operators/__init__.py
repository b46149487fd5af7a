"""Generic DataFrame operators with no billing or finance logic."""
