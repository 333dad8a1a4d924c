"""DataFrame-to-DataFrame transformations: unnesting, the orders mart, reports, cleaning and checks."""
