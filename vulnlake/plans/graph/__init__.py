"""Analysis of repository graph structure and vulnerability exposure propagation."""
