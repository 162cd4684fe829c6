"""Processing of analyst feedback: comments, corrections and review labels."""
