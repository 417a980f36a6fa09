SELECT b.run, b.phase, b.last_epoch,
       (CASE WHEN b.phase = 'combined' THEN r.final_epochs ELSE r.epochs END)::INT AS epoch_limit,
       CASE WHEN b.stop_epoch IS NOT NULL THEN 'early_stopped'
            WHEN b.last_epoch >= CASE WHEN b.phase = 'combined' THEN r.final_epochs ELSE r.epochs END THEN 'completed'
            ELSE 'incomplete' END AS status
FROM {{best_epoch}} b JOIN {{load_run_configs}} r USING (run)
