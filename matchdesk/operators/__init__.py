"""DataFrame transformations for statistics, scores, rankings and assignments."""
