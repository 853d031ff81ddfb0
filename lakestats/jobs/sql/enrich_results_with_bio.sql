-- Every result row paired with each biography row of its athlete: result columns plus sex, height and weight text.
SELECT r.*, b.sex, b.height, b.weight
FROM athlete_event_results r JOIN athlete_bio b ON r.athlete_id = b.athlete_id
