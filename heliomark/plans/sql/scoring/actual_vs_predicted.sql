-- uses: score_saved_models, label_by_peak_fraction
SELECT model_id, site_id, date, pv_labeled::DOUBLE AS actual, probability, predicted,
    if(predicted = 1, if(actual = 1, 'tp', 'fp'), if(actual = 1, 'fn', 'tn')) AS outcome
FROM score_saved_models
JOIN label_by_peak_fraction USING (site_id, date)
WHERE probability IS NOT NULL
