"""DataFrame-to-DataFrame operators of the drug-safety engine."""
