"""Feed health reports covering arrivals, buffers, scheduled tasks and the audit log."""
