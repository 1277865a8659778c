"""Statistical models for solar output, forecast uncertainty and data revisions."""
