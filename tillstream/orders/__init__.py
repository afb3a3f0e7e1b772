"""Order payment status, timeouts and payment delays."""
