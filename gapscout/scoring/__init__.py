"""Supply metrics, anchors and opportunity scores, plus the shortlists and what-if analyses derived from them."""
