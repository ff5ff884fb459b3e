"""General building blocks: cleaning, reshaping, measures, integrity checks and panel models."""
