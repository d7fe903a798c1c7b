"""MLlib purchase classifiers: feature encoding, base learners and their stacked ensemble."""
