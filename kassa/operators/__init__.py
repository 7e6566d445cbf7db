"""DataFrame-to-DataFrame operators: cleaning, sales metrics, event metrics
and landed-line parsing."""
