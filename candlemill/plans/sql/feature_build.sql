WITH bars AS (${current_bars}) ${features}
