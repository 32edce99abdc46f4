"""Models trained on manual labels and on the forward returns of historical signals."""
