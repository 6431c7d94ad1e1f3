"""Generic DataFrame operators; they take column names and an optional series key."""
