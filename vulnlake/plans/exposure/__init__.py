"""Reports on repository exposure to security advisories."""
