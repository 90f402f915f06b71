"""Individual pipeline steps, each run on the full input, for inspecting intermediate results."""
