SELECT model, if(precise, points.threshold, 0.5) AS threshold, if(precise, points.precision, NULL) AS "precision",
    if(precise, points.recall, NULL) AS recall, precise AS floor_reached
FROM (SELECT *, 100 * flagged_rtos >= 35 * flagged_orders AS precise FROM {precision_recall_points}) AS points
QUALIFY row_number() OVER (PARTITION BY model ORDER BY precise DESC, points.recall DESC, points.threshold) = 1
