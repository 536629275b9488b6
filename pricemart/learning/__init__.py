"""Models trained on daily prices. Feature engineering and model fitting run on the cluster."""
