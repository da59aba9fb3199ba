"""Price and occupancy models, and the earnings estimates derived from them."""
