"""DataFrame transformations shared by the batch, streaming and machine learning jobs."""
