"""DataFrame operators of the feature job: cleaning, encoding, reduction, quality."""
