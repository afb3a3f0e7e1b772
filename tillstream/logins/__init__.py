"""Detection of repeated login failures, password spraying, account takeovers and account farms."""
