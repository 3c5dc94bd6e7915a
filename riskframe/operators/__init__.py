"""DataFrame transformations and the lightweight fitted state that some of them learn."""
