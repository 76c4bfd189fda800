"""DataFrame-to-DataFrame operators of the cleaned and published layers."""
