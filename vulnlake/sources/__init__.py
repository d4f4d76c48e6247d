"""Readers and writers for landed input and for the bronze, silver and gold layers."""
