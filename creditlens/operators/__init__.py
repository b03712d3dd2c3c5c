"""DataFrame-in / DataFrame-out report logic."""
