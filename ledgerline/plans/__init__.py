"""Reports and analytic jobs composed from the operators."""
