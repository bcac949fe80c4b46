-- The counted columns of every row, and why it is rejected if it is.
SELECT timestamp, site.*, samples, percent_observed, total_flow, reject_reason FROM labelled
