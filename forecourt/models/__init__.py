"""Statistical models of prices and stations. Feature engineering and training run on the cluster."""
