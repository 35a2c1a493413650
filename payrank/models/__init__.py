"""Payment models: fitting with MLlib, saving, loading and scoring."""
