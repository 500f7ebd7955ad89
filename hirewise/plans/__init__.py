"""Reports, data-quality jobs and loaders composed from the operators."""
