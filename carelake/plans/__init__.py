"""Jobs built from the operators: staging, cleaning, marts, reports, profiling,
data-quality and publishing."""
