"""Input sources: generic streaming sources, Kinesis streams and directories of tables."""
