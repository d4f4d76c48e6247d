"""Individual pipeline steps, run over full tables to trace rows through each job."""
