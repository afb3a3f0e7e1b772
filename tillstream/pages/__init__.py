"""Web page rankings, late-data corrections and visitor navigation analysis."""
