"""Report orchestration: each domain's analyses, their dependencies, and their execution."""
