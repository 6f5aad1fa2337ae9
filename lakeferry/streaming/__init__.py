"""Long-running streaming services that update tables as rows arrive and resume after a restart."""
