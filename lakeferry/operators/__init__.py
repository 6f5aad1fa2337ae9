"""DataFrame-to-DataFrame transformations. These operators never write to tables."""
