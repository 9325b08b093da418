"""DataFrame operators: cleaning, projection, profiling, correlation, modelling and history."""
