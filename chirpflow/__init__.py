"""chirpflow: tweet-sentiment data work as Spark jobs.

Reproducible corpus splits, cleaning and tokenizing of social-media text,
vocabulary encoding, word-vector alignment, feature export, data-parallel
training of five text classifiers, batch scoring and a restart-safe
scoring stream.  See :mod:`chirpflow.plans` for the named jobs.
"""
