"""Report operators: lazy DataFrame-to-DataFrame functions."""
