"""DataFrame-to-DataFrame building blocks, each module with reference SQL for its results.

summary     per-course and per-category roll-ups of the purchase feed
quality     row checks, de-duplication, the purchase-level join
audit       payment methods, discounts and the learner sheet
profiling   table shape, column profiles, numeric descriptions, frequencies
reports     dashboard filters, headline figures, top-k and chart views
statistics  histograms, densities, trend line and band, correlations, box plots
quantiles   exact quantiles in bounded memory
features    course features, design matrix, split, scaling
models      the five regressors, their scores and drivers
decisions   proposal features, forecast bounds, tiers and advice
catalog     catalogue edits and batch totals
"""
