"""Entity resolution for customers and cities that appear under different ids or spellings."""
