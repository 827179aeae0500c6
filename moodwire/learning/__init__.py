"""Jobs that train models or evaluate scorers against human-labeled data."""
