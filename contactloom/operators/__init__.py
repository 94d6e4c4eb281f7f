"""DataFrame transformations for the interaction table pipeline, and general-purpose table operators."""
