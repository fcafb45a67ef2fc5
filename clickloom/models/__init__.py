"""Click models: training, scoring, persistence and model selection."""
