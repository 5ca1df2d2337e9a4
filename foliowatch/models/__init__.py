"""Models trained on event data: classifiers, editor segmentation and activity forecasting."""
