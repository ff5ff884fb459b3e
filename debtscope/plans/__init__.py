"""Named analyses, loads and dashboard computations, and the jobs that run them over a data folder."""
