-- Every served score with its place in its call.
SELECT *, unnest(served) AS proba, generate_subscripts(served, 1) AS place FROM inference_calls
