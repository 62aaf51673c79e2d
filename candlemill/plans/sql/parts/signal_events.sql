WITH bars AS (${current_bars}) ${signals_of_bars}
