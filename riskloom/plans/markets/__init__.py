"""Analysis and forecasting jobs for monthly market prices."""
