"""DataFrame-to-DataFrame operators over pitches and the tables derived from them."""
