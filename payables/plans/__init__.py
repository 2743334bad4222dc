"""Report plans composed from the operators, and analyses built on them."""
