"""Models trained on hostnames, listings and the audit history."""
