"""DataFrame operators that take their keys, periods and measures as arguments."""
